select c.table_schema, c.table_name, t.table_type, c.column_name, c.ordinal_position, c.column_type, c.column_key, c.column_default
from source_column_catalog c join source_table_catalog t on t.table_schema = c.table_schema and t.table_name = c.table_name
