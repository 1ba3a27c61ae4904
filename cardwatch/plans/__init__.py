"""Plans that compose the operators: the derived warehouse model, the
warehouse storage, the load jobs, the reports and the audits."""
