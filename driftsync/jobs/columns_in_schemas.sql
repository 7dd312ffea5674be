select table_schema, table_name, column_name, ordinal_position, column_type, column_key, column_default from source_column_catalog where table_schema in ('core', 'billing_0000', 'crm_0001', 'hr_0002')
