"""Management reports built on the treatment fact table and the prescription summary."""
