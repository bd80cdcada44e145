-- uses: rating_by_age
SELECT *, ((31 * player_id::HUGEINT + match_id) % 10 + 10) % 10 < 7 AS training FROM rating_by_age
