-- include: ledger
SELECT txid, time,
       list_transform(vin, lambda x: CASE WHEN x.txid IS NULL THEN {'txid': 'n/a', 'vout': -1}
                                     ELSE {'txid': x.txid, 'vout': x.vout} END) AS vin,
       list_transform(vout, lambda o: CASE WHEN o.scriptPubKey.addresses IS NULL
                                           OR len(o.scriptPubKey.addresses) = 0
                                      THEN {'addresses': ['n/a'], 'value': CAST(-1 AS DECIMAL(20,8))}
                                      ELSE {'addresses': o.scriptPubKey.addresses, 'value': o.value} END) AS vout
FROM tx_archive WHERE time IS NOT NULL
