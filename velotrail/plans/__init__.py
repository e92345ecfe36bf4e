"""Jobs: the landing and refresh jobs over a warehouse, and every report as a (spark, folder) job."""
