SELECT *, first_event::DATE AS event_date FROM interactions
