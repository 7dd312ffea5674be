select run_id, table_schema, table_name, status, started_at, count(*) as copies
from sync_log group by all having count(*) >= 2
