-- First delivery of every event key in fetch order, with its delivery count.
with {fire_rows},
ranked as (
  select *, row_number() over (partition by event_key order by fetched_at, fetch_id, row_no) as rn,
         count(*) over (partition by event_key) as deliveries
  from rows_
)
select event_key, fetch_id, row_no, acq_datetime, latitude, longitude, satellite, confidence, deliveries
from ranked where rn = 1
