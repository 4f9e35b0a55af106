-- Published quakes per UTC origin day and first fire sightings per acquisition day.
with {features},
{fire_rows},
firsts as (
  select *, row_number() over (partition by id order by fetched_at, poll_id, position) as rn from valid
),
sightings as (
  select *, row_number() over (partition by event_key order by fetched_at, fetch_id, row_no) as rn from rows_
)
select day, hazard, count(*) as events from (
  select cast(make_timestamp("time" * 1000) as date) as day, 'earthquake' as hazard
  from firsts where rn = 1 and time_str is not null
  union all
  select cast(timezone('UTC', acq_datetime) as date) as day, 'wildfire' as hazard
  from sightings where rn = 1 and acq_datetime is not null
) group by day, hazard
