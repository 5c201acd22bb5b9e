SELECT * FROM dim_phase
