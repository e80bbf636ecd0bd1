-- Each described lookup once for every tenant of its origin.
SELECT * FROM ${described_lookups} JOIN (SELECT DISTINCT origin_id, tenant_id FROM ${origin_routes}) USING (origin_id)
