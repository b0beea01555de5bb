-- Shares labelled third party or executor, and active or inactive on 2026-01-01.
SELECT rule_id, item_seq, person_id, share_pct, beneficiary,
       CASE WHEN beneficiary = 'T' THEN 'TERCEIRO' ELSE 'EXECUTOR' END AS party,
       CASE WHEN ends_at < TIMESTAMP '2026-01-01 00:00:00' THEN 'INATIVO' ELSE 'ATIVO' END AS status
FROM rule_shares
