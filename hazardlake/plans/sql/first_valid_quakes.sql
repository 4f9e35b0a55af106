-- One row per quake id: its first valid appearance in poll order.
with {features},
ranked as (
  select *, row_number() over (partition by id order by fetched_at, poll_id, position) as rn from valid
)
select id, place, magnitude, magType, "time", time_str, longitude, latitude, depth, tsunami, sig, "type",
       status, gap, rms
from ranked where rn = 1
