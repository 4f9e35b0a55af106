-- Feature appearances of successful polls with the publisher's validity rule.
-- Shared prefix of the quake feed queries; `appearances` is its result.
appearances as (
  select p.poll_id, p.fetched_at, s.position, s.f
  from quake_polls p,
       lateral (select unnest(p.features) as f, generate_subscripts(p.features, 1) as position) s
  where p.http_status = 200 and p.features is not null
),
valid as (
  select poll_id, fetched_at, position,
         f.id as id, f.properties.place as place, f.properties.mag as magnitude,
         f.properties.magType as magType, f.properties."time" as "time",
         case when f.properties."time" is null or f.properties."time" = 0 then null
              else strftime(make_timestamp(f.properties."time" * 1000), '%Y-%m-%dT%H:%M:%S')
                   || case when ((f.properties."time" % 1000) + 1000) % 1000 = 0 then ''
                           else '.' || lpad(cast(((f.properties."time" % 1000) + 1000) % 1000 as varchar), 3, '0') || '000' end
                   || '+00:00' end as time_str,
         f.geometry.coordinates[1] as longitude, f.geometry.coordinates[2] as latitude,
         f.geometry.coordinates[3] as depth,
         coalesce(cast(f.properties.tsunami as varchar), 'None') as tsunami,
         f.properties.sig as sig, f.properties."type" as "type", f.properties.status as status,
         f.properties.gap as gap, f.properties.rms as rms, f.properties.updated as updated
  from appearances
  where f.properties is not null and f.geometry is not null and f.geometry.coordinates is not null
    and len(f.geometry.coordinates) >= 3 and f.id is not null
)
