-- uses: tenant_scan
FROM tenant_scan
