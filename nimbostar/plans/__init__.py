"""The four daily pipeline stages (extract, land, transform, publish) and the jobs that orchestrate them."""
