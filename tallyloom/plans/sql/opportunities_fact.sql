SELECT * FROM opportunities_fact
