-- Each identity once per tenant map line of its organisation.
SELECT org_id, origin_type_id, identities.origin_id, label FROM identities JOIN org_tenants USING (org_id)
