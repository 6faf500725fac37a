"""Patient identity resolution. Duplicate registrations split a history, hiding readmissions and inflating first visits."""
