"""Session reports, result panels and exports."""
