WITH plausible AS (
    SELECT * FROM trips WHERE trip_tot < 500 AND dist > 0 AND dist <= 100 AND dur > 1 AND dur <= 14400
), moments AS (
    SELECT avg(dist) AS x, avg(dur) AS t, avg(fare) AS y, var_pop(dist) AS xx, var_pop(dur) AS tt,
           covar_pop(dist, dur) AS xt, covar_pop(dist, fare) AS xy, covar_pop(dur, fare) AS ty
    FROM plausible
    WHERE fare > 0 AND fare < 500
)
SELECT id, dist, dur,
       CASE WHEN xx * tt - xt * xt > 1e-12 * xx * tt
            THEN y + ((xy * tt - ty * xt) * (dist - x) + (ty * xx - xy * xt) * (dur - t)) / (xx * tt - xt * xt)
       END AS predicted_fare
FROM plausible, moments
WHERE fare IS NULL
