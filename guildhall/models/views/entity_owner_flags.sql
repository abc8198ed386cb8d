-- Owners are ranked within pieces, a day each or a range of ids at midnight, and the sizes of the
-- earlier pieces are added. So no task has to sort all the owners without a person or a team.
WITH owners AS (
    SELECT owner.* EXCEPT (owner.id), owner.id AS owner_id, ae_cost_center,
           CASE WHEN ae_type = 'V' AND entity.developer_rid IS NOT NULL THEN 'Freelancer'
                WHEN ae_type = 'V' AND entity.company_rid IS NOT NULL THEN 'Agency'
                WHEN ae_type = 'C' THEN 'Client'
                ELSE 'Unknown' END AS subtype,
           coalesce(removed_ts, timestamp_ntz '9999-12-31') AS _until,
           _until > CAST(date(_until) AS timestamp_ntz) AS _is_after_midnight,
           struct(
               date(_until), _is_after_midnight, if(_is_after_midnight, 0, shiftright(owner.id, 20))
           ) AS _piece
    FROM {{entity_owner.*}} owner
    LEFT JOIN {{entity}} entity ON entity.id = entity_id
),
person_pieces AS (
    SELECT person_uid, subtype, _piece,
           sum(count(*)) OVER (PARTITION BY person_uid, subtype ORDER BY _piece DESC) - count(*) AS n
    FROM owners GROUP BY person_uid, subtype, _piece
),
team_pieces AS (
    SELECT org_uid, _piece,
           sum(count(*)) OVER (PARTITION BY org_uid ORDER BY _piece DESC) - count(*) AS n
    FROM owners GROUP BY org_uid, _piece
)
SELECT *, subtype = 'Freelancer' AND rn_fl = 1
          OR subtype IN ('Client', 'Agency') AND rn_team = 1 AS is_latest
FROM (
    SELECT o.*,
           p.n + row_number() OVER (
               PARTITION BY o.person_uid, o.subtype, o._piece ORDER BY _until DESC, owner_id DESC
           ) AS rn_fl,
           t.n + row_number() OVER (
               PARTITION BY o.org_uid, o._piece ORDER BY _until DESC, owner_id DESC
           ) AS rn_team
    FROM owners o
    JOIN person_pieces p
      ON p.person_uid <=> o.person_uid AND p.subtype = o.subtype AND p._piece = o._piece
    JOIN team_pieces t ON t.org_uid <=> o.org_uid AND t._piece = o._piece
)
