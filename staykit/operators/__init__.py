"""DataFrame operators: rules, audit trail, model, reports and derivations."""
