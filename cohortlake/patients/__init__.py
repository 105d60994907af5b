"""Patient data: master table, demographics, registry, hospital stays and identity resolution."""
