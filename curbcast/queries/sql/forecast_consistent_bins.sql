-- uses: city_matches as usual, rebinned_points as forecast_points, city_matches
SELECT payload_id, step, m.time, m.trnd, m.prnd, m.crit, m.bucket.crit AS matched_crit,
       m.bucket.rides AS rides, m.bucket.d_hr_cab AS d_hr_cab, m.bucket.crit IS DISTINCT FROM u.bucket.crit AS changed
FROM city_matches m JOIN usual u USING (payload_id, step)
