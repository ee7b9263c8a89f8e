"""Dashboard metadata provisioning: copy the templates for each tenant and point them at the tenant's database."""
