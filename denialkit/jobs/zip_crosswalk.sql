-- ZIP crosswalk: state timing joined on the state code, then the Virginia county rules.
SELECT z.zip5, z.fipscounty, z.ssastate, z.state_abbr,
       CASE WHEN z.state_abbr = 'VA' AND z.fipscounty IN ('51013', '51059', '51510', '51600', '51610') THEN 'VANorth'
            WHEN z.state_abbr = 'VA' THEN 'VASouth' ELSE t.area END AS area,
       CASE WHEN z.state_abbr = 'VA' AND z.fipscounty IN ('51013', '51059', '51510', '51600', '51610') THEN NULL
            WHEN z.state_abbr = 'VA' THEN 2011 ELSE t.first_treat_year END AS first_treat_year,
       CASE WHEN z.state_abbr = 'VA' AND z.fipscounty IN ('51013', '51059', '51510', '51600', '51610') THEN FALSE
            WHEN z.state_abbr = 'VA' THEN TRUE ELSE t.ever_treated END AS ever_treated
FROM {{zip_state}} z
LEFT JOIN {{state_timing}} t ON z.ssastate = t.state
