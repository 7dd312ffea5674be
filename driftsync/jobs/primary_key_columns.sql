select table_schema, table_name, list(column_name order by ordinal_position) as key_columns from source_column_catalog where column_key = 'PRI' group by table_schema, table_name
