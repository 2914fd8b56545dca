"""Jobs over a tables folder, each with keyword parameters, and the SQL that states their results."""
