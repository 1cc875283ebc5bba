-- needs: merged_daily_dataset
SELECT meter_id, month,
       avg(CASE WHEN year = 2004 THEN electricity_total END) AS y2004,
       avg(CASE WHEN year = 2005 THEN electricity_total END) AS y2005,
       avg(CASE WHEN year = 2006 THEN electricity_total END) AS y2006,
       avg(CASE WHEN year = 2007 THEN electricity_total END) AS y2007,
       avg(CASE WHEN year = 2008 THEN electricity_total END) AS y2008,
       avg(CASE WHEN year = 2009 THEN electricity_total END) AS y2009,
       avg(CASE WHEN year = 2010 THEN electricity_total END) AS y2010,
       avg(CASE WHEN year = 2011 THEN electricity_total END) AS y2011,
       avg(CASE WHEN year = 2012 THEN electricity_total END) AS y2012,
       avg(CASE WHEN year = 2013 THEN electricity_total END) AS y2013,
       avg(CASE WHEN year = 2014 THEN electricity_total END) AS y2014,
       avg(CASE WHEN year = 2015 THEN electricity_total END) AS y2015,
       avg(CASE WHEN year = 2016 THEN electricity_total END) AS y2016,
       avg(CASE WHEN year = 2017 THEN electricity_total END) AS y2017,
       avg(CASE WHEN year = 2018 THEN electricity_total END) AS y2018
FROM merged_daily_dataset WHERE electricity_total IS NOT NULL GROUP BY 1, 2
