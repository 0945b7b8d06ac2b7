"""DataFrame transformations: detection, rewriting, record linkage, reports and audits."""
