-- The features with the batch and scope under which they are written as text.
-- uses: host_minute_features, batch_tags
SELECT batch, if(contains(keyIp, '202.113.') OR contains(keyIp, '59.67.'), 'inner', 'outer')
    AS scope, f.*
FROM host_minute_features f JOIN batch_tags USING (filename)
