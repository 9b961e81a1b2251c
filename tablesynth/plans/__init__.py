"""Jobs over whole tables, each runnable as (spark, tables_dir) -> DataFrame."""
