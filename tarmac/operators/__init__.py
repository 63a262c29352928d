"""``DataFrame -> DataFrame`` operators of the departure, weather, model and board jobs."""
