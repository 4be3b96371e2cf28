block_archive AS (
  SELECT * FROM blocks
  WHERE raw_text IS NULL AND hash IS NOT NULL AND time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hash
                             ORDER BY fetched_at DESC NULLS LAST, confirmations DESC NULLS LAST) = 1
)
