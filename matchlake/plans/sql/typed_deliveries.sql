-- Numeric columns as INT: one to nine ASCII digits give their number, anything else NULL.
SELECT source_file,
       CASE WHEN regexp_full_match(match_number, '[0-9]{1,9}') THEN CAST(match_number AS INTEGER) END AS match_number,
       season, city, venue, gender, umpires, winner, player_of_match, match_type, toss_winner, toss_decision, teams, team, "over",
       CASE WHEN regexp_full_match(ballno, '[0-9]{1,9}') THEN CAST(ballno AS INTEGER) END AS ballno,
       batter, bowler, non_striker,
       CASE WHEN regexp_full_match(runs_batter, '[0-9]{1,9}') THEN CAST(runs_batter AS INTEGER) END AS runs_batter,
       CASE WHEN regexp_full_match(runs_extras, '[0-9]{1,9}') THEN CAST(runs_extras AS INTEGER) END AS runs_extras,
       CASE WHEN regexp_full_match(legbyes, '[0-9]{1,9}') THEN CAST(legbyes AS INTEGER) END AS legbyes,
       CASE WHEN regexp_full_match(wides, '[0-9]{1,9}') THEN CAST(wides AS INTEGER) END AS wides,
       CASE WHEN regexp_full_match(noballs, '[0-9]{1,9}') THEN CAST(noballs AS INTEGER) END AS noballs,
       CASE WHEN regexp_full_match(byes, '[0-9]{1,9}') THEN CAST(byes AS INTEGER) END AS byes,
       kind, player_out, fielders,
       CASE WHEN regexp_full_match(runs_total, '[0-9]{1,9}') THEN CAST(runs_total AS INTEGER) END AS runs_total
FROM delivery_rows
