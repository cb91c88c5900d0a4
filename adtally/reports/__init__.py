"""KPIs and analyses. ``queries`` runs them on source tables, ``star`` on a stored warehouse."""
