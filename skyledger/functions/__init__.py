"""Native column expressions that require no shuffles or Python UDFs."""
