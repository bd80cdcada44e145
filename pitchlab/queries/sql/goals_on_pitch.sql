-- uses: timed_listings
WITH scored AS (
    SELECT DISTINCT
        event_no, match_id, team_id, unnest([tag.id FOR tag IN tags]) AS tag_id,
        greatest(floor(event_sec / 60), 0) AS elapsed,
        if(match_period = '1H', least(elapsed, 44), 45 + elapsed) AS minute
    FROM match_events
    WHERE event_type IN (1, 2, 3, 8, 10) AND match_period IN ('1H', '2H') AND event_sec IS NOT NULL
),
cards AS (
    SELECT
        match_id, player_id,
        min(nullif(if(regexp_full_match(red_cards, '[0-9]{1,9}'), red_cards, '0')::INT, 0)) AS red
    FROM listings
    GROUP BY ALL
),
spells AS (
    SELECT *, if(starter, 0, minute_in) AS came, least(minute_out, red) AS went
    FROM timed_listings JOIN cards USING (match_id, player_id)
),
witnessed AS (
    SELECT
        t.match_id, t.player_id, greatest(coalesce(went, 90)::BIGINT - came, 0) AS minutes,
        count(*) FILTER ((s.team_id = t.team_id) = (tag_id = 101)) AS scored,
        count(*) FILTER ((s.team_id = t.team_id) = (tag_id = 102)) AS conceded
    FROM spells t
    LEFT JOIN scored s ON s.match_id = t.match_id AND tag_id IN (101, 102)
        AND s.minute >= came AND s.minute < coalesce(went, 'infinity'::DOUBLE)
    WHERE came < coalesce(went, 'infinity'::DOUBLE) AND t.team_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    competition_id, season, player_id, sum(w.minutes)::BIGINT AS minutes,
    sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
    90 * (goals_for - goals_against) / nullif(sum(w.minutes), 0) AS balance_per_90
FROM witnessed w
JOIN first_records USING (match_id)
GROUP BY competition_id, season, player_id
