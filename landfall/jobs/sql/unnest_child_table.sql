WITH received AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_records WHERE resource = 'shipments')
),
shipments AS (
    SELECT record_id,
           CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.id' AS BIGINT) END AS shipment_id,
           CASE WHEN json_type(doc, '$.address.city') = 'VARCHAR' THEN doc ->> '$.address.city' END AS city,
           json_extract(doc, '$.parcels[*]') AS list
    FROM received
    WHERE json_type(doc, '$.parcels') = 'ARRAY'
),
parcels AS (SELECT *, generate_subscripts(list, 1) - 1 AS place, unnest(list) AS parcel FROM shipments)
SELECT record_id, place::INT AS parcel_no, shipment_id, city,
       CASE WHEN json_type(parcel, '$.code') = 'VARCHAR' THEN parcel ->> '$.code' END AS code,
       CASE WHEN json_type(parcel, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (parcel ->> '$.weight')::DOUBLE END AS weight
FROM parcels
