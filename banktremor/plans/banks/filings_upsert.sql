SELECT cert, repdte, filing_id, make_timestamp(epoch_us(f.filed_at)) AS filed_at, asset, netinc, dep, nim
FROM filings f
QUALIFY row_number() OVER (PARTITION BY cert, repdte ORDER BY f.filed_at DESC, filing_id DESC) = 1
