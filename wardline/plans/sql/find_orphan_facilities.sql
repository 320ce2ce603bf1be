SELECT *, (SELECT min(h.facility_id) FROM hospitals AS h
           WHERE ltrim(trim(h.facility_id, ' '), '0') = ltrim(trim(orphans.facility_id, ' '), '0')) AS probable_id
FROM (SELECT facility_id, count(*) AS row_count,
             first(facility_name ORDER BY record_id) AS facility_name, first(state ORDER BY record_id) AS state
      FROM feed ANTI JOIN hospitals USING (facility_id)
      WHERE facility_id IS NOT NULL
      GROUP BY facility_id) AS orphans
