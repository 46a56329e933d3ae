SELECT cfas_cfac_id, region, cfas_instance_url, cfas_integration_type,
       cfas_enable_open_api, false AS cfas_enable_approver_duplication,
       cfas_enable_uvpd_cache, false AS cfas_enable_product_rules_lazy_loading,
       cfas_import_folder
FROM cfas_account_settings
