"""Sources: warehouse-side tables, the landing area, delimited files, workbooks and archives."""
