"""Jobs that process headlines, labelled sentences and regional articles."""
