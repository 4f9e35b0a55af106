-- Failed polls and invalid feature appearances with the first failing check.
select poll_id, 0 as position, cast(null as varchar) as id, 'failed_poll' as reason
from quake_polls where http_status <> 200 or features is null
union all
select poll_id, position, f.id as id,
       case when f.properties is null then 'no_properties'
            when f.geometry is null or f.geometry.coordinates is null then 'no_geometry'
            when len(f.geometry.coordinates) < 3 then 'short_coordinates'
            else 'no_id' end as reason
from (select p.poll_id, s.f, s.position
      from quake_polls p,
           lateral (select unnest(p.features) as f, generate_subscripts(p.features, 1) as position) s
      where p.http_status = 200 and p.features is not null)
where f.properties is null or f.geometry is null or f.geometry.coordinates is null
   or len(f.geometry.coordinates) < 3 or f.id is null
