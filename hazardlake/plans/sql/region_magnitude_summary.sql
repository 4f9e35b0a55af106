-- Published quakes per region of their place text.
with {features},
ranked as (
  select *, row_number() over (partition by id order by fetched_at, poll_id, position) as rn from valid
),
regions as (
  select case when place is null or position(',' in place) = 0 then 'Unknown'
              else regexp_replace(regexp_replace(split_part(place, ',', -1),
                   '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+', ''), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '') end as region,
         magnitude
  from ranked where rn = 1
)
select region, count(*) as quakes,
       count(*) filter (where magnitude > 3.5 or isnan(magnitude)) as alerts,
       avg(magnitude) filter (where not isnan(magnitude)) as mean_magnitude,
       max(magnitude) filter (where not isnan(magnitude)) as max_magnitude
from regions group by region
