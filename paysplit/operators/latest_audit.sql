-- Rows of each line's highest-numbered audit, whatever its kind.
SELECT a.audit_id, a.line_id, a.audit_kind, a.audited_at, a.reason_id, a.item_kind, a.billed_value, a.adjusted_value
FROM audit_findings a
WHERE a.audit_id = (SELECT max(x.audit_id) FROM audit_findings x WHERE x.line_id = a.line_id)
