-- needs: current_readings
SELECT * FROM current_readings
