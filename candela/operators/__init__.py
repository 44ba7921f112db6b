"""DataFrame-to-DataFrame operators: selection, cleaning, indicators, reports and audits."""
