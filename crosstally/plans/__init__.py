"""Jobs that combine operators and persisted tables to process orders, check results and model builds."""
