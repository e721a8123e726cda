"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

These compose the operators into the queries a data team runs: the audit and its reports,
cleaning, warehouse loads, marts and KPIs, and the end-to-end runs.
"""
