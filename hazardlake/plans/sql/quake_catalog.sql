-- Latest valid appearance per id, with first / last poll and appearance count.
with {features},
ranked as (
  select *,
         row_number() over (partition by id order by fetched_at desc, poll_id desc, position desc) as rn,
         first_value(poll_id) over (partition by id order by fetched_at, poll_id, position
                                    rows between unbounded preceding and unbounded following) as first_poll_id,
         count(*) over (partition by id) as appearances
  from valid
)
select id, place, magnitude, magType, time_str, longitude, latitude, depth, status, updated,
       first_poll_id, poll_id as last_poll_id, appearances
from ranked where rn = 1
