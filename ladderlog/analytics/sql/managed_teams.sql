SELECT DISTINCT lower(trim(player_first_name, ' ')) || ' ' || lower(trim(player_last_name, ' '))
                    AS manager,
       league_id, id AS league_entry
FROM league_rosters
WHERE trim(player_first_name, ' ') <> '' AND trim(player_last_name, ' ') <> ''
