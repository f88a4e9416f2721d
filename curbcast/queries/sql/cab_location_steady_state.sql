-- uses: area_moves
-- Every jump lands on any area alike, so the shares are proportional to the visits between two jumps.
WITH RECURSIVE areas AS (
    SELECT source AS area FROM area_moves UNION SELECT target FROM area_moves
), chances AS MATERIALIZED (
    SELECT source, target, moves / sum(moves) OVER (PARTITION BY source) AS chance FROM area_moves
), visits AS (
    SELECT 0 AS turn, area, 1::DOUBLE AS mass FROM areas
    UNION ALL
    SELECT turn + 1, target, 0.85 * sum(mass * chance)
    FROM visits JOIN chances ON source = area
    WHERE turn < 200
    GROUP BY turn, target
)
SELECT area,
       (SELECT coalesce(sum(moves), 0) FROM area_moves WHERE source = area)::BIGINT AS pickups,
       (SELECT coalesce(sum(moves), 0) FROM area_moves WHERE target = area)::BIGINT AS dropoffs,
       sum(mass) / sum(sum(mass)) OVER () AS share
FROM visits
GROUP BY area
