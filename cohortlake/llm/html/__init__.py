"""Extract the main content of web pages by inferring each site's template."""
