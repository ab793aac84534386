"""Reports for marketing, merchandising and supply chain, built on the silver tables."""
