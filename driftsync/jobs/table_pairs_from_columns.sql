select table_schema, table_name, count(*) as columns from source_column_catalog group by 1, 2 order by 1, 2
