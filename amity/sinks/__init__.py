"""Writers: catalog tables, views and text report folders."""
