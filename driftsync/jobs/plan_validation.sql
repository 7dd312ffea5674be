with known as (select distinct table_schema, table_name from source_table_catalog),
p as (select p.*, k.table_name is not null as is_known from sync_plan p
      left join known k on k.table_schema = p.table_schema and k.table_name = p.table_name),
cols as (select distinct table_schema, table_name, column_name from source_column_catalog)
select table_schema, table_name, 'unknown_table' as problem, cast(null as varchar) as detail from p where not is_known
union
select p.table_schema, p.table_name, 'unknown_key_column', k.name
from p, unnest(p.key_columns) as k(name)
where p.is_known and not exists (select 1 from cols c where c.table_schema = p.table_schema and c.table_name = p.table_name and c.column_name = k.name)
union
select table_schema, table_name, 'unknown_order_column', order_column from p
where is_known and order_column is not null
  and not exists (select 1 from cols c where c.table_schema = p.table_schema and c.table_name = p.table_name and c.column_name = p.order_column)
union
select table_schema, table_name, 'bad_conflict', conflict from p where is_known and conflict not in ('overwrite', 'keep')
