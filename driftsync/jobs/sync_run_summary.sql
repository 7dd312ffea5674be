with d as (select distinct * from sync_log)
select run_id,
  count(distinct case when status = 'committed' then (table_schema, table_name) end) as committed,
  count(distinct case when status = 'failed' then (table_schema, table_name) end) as failed,
  count(distinct case when status = 'running' then (table_schema, table_name) end) as running,
  cast(coalesce(sum(rows_inserted) filter (where status = 'committed'), 0) as bigint) as rows_inserted,
  cast(coalesce(sum(rows_updated) filter (where status = 'committed'), 0) as bigint) as rows_updated,
  min(started_at) as started_at, max(finished_at) as finished_at, bool_or(status = 'running') as stopped
from d group by run_id
