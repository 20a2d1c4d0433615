"""Jobs that analyse bank share prices."""
