"""Publishing jobs that turn inbox files into map layers, run history, current-state tables and exports."""
