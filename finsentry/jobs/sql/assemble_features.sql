SELECT row_id, Class AS label,
       [Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20,
        V21, V22, V23, V24, V25, V26, V27, V28, Amount] AS features
FROM cards
WHERE Time IS NOT NULL AND V1 IS NOT NULL AND V2 IS NOT NULL AND V3 IS NOT NULL AND V4 IS NOT NULL
  AND V5 IS NOT NULL AND V6 IS NOT NULL AND V7 IS NOT NULL AND V8 IS NOT NULL AND V9 IS NOT NULL
  AND V10 IS NOT NULL AND V11 IS NOT NULL AND V12 IS NOT NULL AND V13 IS NOT NULL AND V14 IS NOT NULL
  AND V15 IS NOT NULL AND V16 IS NOT NULL AND V17 IS NOT NULL AND V18 IS NOT NULL AND V19 IS NOT NULL
  AND V20 IS NOT NULL AND V21 IS NOT NULL AND V22 IS NOT NULL AND V23 IS NOT NULL AND V24 IS NOT NULL
  AND V25 IS NOT NULL AND V26 IS NOT NULL AND V27 IS NOT NULL AND V28 IS NOT NULL AND Amount IS NOT NULL
