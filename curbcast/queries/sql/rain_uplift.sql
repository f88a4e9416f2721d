-- uses: area_history
SELECT comm_pick, wet.prnd, count(*) AS buckets, sum(wet.avged_over)::BIGINT AS wet_hours,
       sum(wet.rides * wet.avged_over) / sum(dry.rides * wet.avged_over) AS rides_ratio,
       sum(wet.d_hr_cab * wet.avged_over) / nullif(sum(dry.d_hr_cab * wet.avged_over), 0) AS income_ratio
FROM area_history wet JOIN area_history dry USING (comm_pick, trnd, day, hour)
WHERE wet.prnd > 0 AND dry.prnd = 0 AND wet.d_hr_cab IS NOT NULL AND dry.d_hr_cab IS NOT NULL
GROUP BY ALL
