"""Sources and sinks: table folders, landed page files, the silver and gold stores."""
