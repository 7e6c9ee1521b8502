"""Column-level building blocks: JSON payload access, HTML meta tags, link rules, times."""
